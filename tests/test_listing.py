"""Listing-page extraction: hand-written page variants and a sequential brute-force check."""

from __future__ import annotations

import datetime as dt
import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktrail.sources import listing_html
from stocktrail.sources.listing_html import read_page

# A made-up listing page row in the layout of the trades table.
ROW = """<tr>
<td><h3 class="q-fieldset politician-name text-[13px]"><a>Bo J. Reed</a></h3>
  <span class="q-field party">Republican</span><span class="q-field chamber">House</span>
  <span class="q-field state">CA</span></td>
<td><h3 class="q-fieldset issuer-name">Birch &amp; Co</h3><br>
  <span class="q-field issuer-ticker">BIR:US</span></td>
<td><div>11 Jun</div><div>2024</div></td>
<td><div>5 Jun</div><div>2024</div></td>
<td><span>6</span><span>days</span></td>
<td> Self </td><td>sell</td><td>1K–15K</td><td>$12.50</td>{extra}
</tr>"""
TABLE = '<table class="q-table trades-table"><thead><tr><th>ignored</th></tr></thead><tbody>{rows}</tbody></table>'


def page(rows=None, before="", table=TABLE):
    rows = ROW.format(extra="") if rows is None else rows
    return f"<html><body>{before}{table.format(rows=rows)}</body></html>"


def test_reads_the_fields_of_a_row():
    (row,) = read_page(page())
    assert row["error"] is None
    assert row["politician"] == "Bo J. Reed"
    assert (row["party"], row["chamber"], row["state"]) == ("Republican", "House", "CA")
    assert (row["issuer_name"], row["issuer_ticker"]) == ("Birch & Co", "BIR:US")
    assert row["cells"][2] == "11 Jun2024"
    assert row["cells"][5] == " Self "
    assert len(row["cells"]) == 9


@pytest.mark.parametrize(
    "html",
    [
        page(ROW.format(extra='<td><a href="#">Details</a></td>')),
        page(before='<table class="q-table stats-table"><tbody><tr><td>x</td></tr></tbody></table>'),
        page(before="<script>var t='<table class=\"q-table trades-table\"><tbody><tr><td>a</td></tr></tbody></table>';</script>"),
        page(before='<!-- <table class="q-table trades-table"><tbody><tr><td>a</td></tr></tbody></table> -->'),
        page(before='<table class="q-table   trades-table"><tbody><tr><td>x</td></tr></tbody></table>'),
    ],
    ids=["tenth-cell", "other-table-first", "table-in-script", "table-in-comment", "spaced-class-first"],
)
def test_variants_give_the_same_record(html):
    (row,) = read_page(html)
    assert row["error"] is None and row["politician"] == "Bo J. Reed"
    assert row["issuer_ticker"] == "BIR:US"


def test_page_level_errors():
    assert isinstance(read_page("<html><body><h1>429 Too Many Requests</h1></body></html>"), str)
    swapped = page(table='<table class="trades-table q-table"><tbody>{rows}</tbody></table>')
    assert isinstance(read_page(swapped), str)
    no_tbody = '<table class="q-table trades-table"><tr><td>x</td></tr></table>'
    assert read_page(no_tbody) == "trades table has no tbody"
    assert read_page(page(rows="")) == []


def test_row_level_errors():
    eight = ROW.format(extra="").replace("<td>$12.50</td>", "")
    assert "cells" in read_page(page(eight))[0]["error"]
    two_fields = ROW.format(extra="").replace('<span class="q-field state">CA</span>', "")
    assert "q-field" in read_page(page(two_fields))[0]["error"]
    four = ROW.format(extra="").replace("</td>", '<span class="q-field x">y</span></td>', 1)
    assert "q-field" in read_page(page(four))[0]["error"]
    fieldset_only = ROW.format(extra="").replace('class="q-field state"', 'class="q-fieldset state"')
    assert "q-field" in read_page(page(fieldset_only))[0]["error"]


def test_void_tags_and_entities():
    html = page(ROW.format(extra="").replace("Birch &amp; Co", "Birch &#x27;n&#39; Co<br/><img src=x>"))
    (row,) = read_page(html)
    assert row["issuer_name"] == "Birch 'n' Co" and row["error"] is None


# Odd pieces of markup, made up for the test.
ODD = ["<!-- a -- b -->", "<!-->", "<script>if (a < b) '</td>'</script>", "<STYLE>td {}</STYLE>", "<td class=q-field>", "</ td>",
       "<title>a</title>", "<textarea><td></textarea>", "a < b &amp; c", "&lt", "<br/>", "<div/>", "</div>", "</table>",
       "<template>t</template>", "<![CDATA[x]]>", "<?x?>", '<a b="x>y">', "<", "<td"]


@pytest.mark.parametrize("odd", ODD)
def test_plain_markup_reads_as_the_standard_parser_reads_it(odd, monkeypatch):
    whole = page(ROW.format(extra="<td>tenth</td>"))
    pages = [whole[:at] + odd + whole[at:] for at, mark in enumerate(whole) if mark == "<"]
    found = [read_page(p) for p in pages]
    # Without plain markup the standard parser reads everything.
    monkeypatch.setattr(listing_html, "PLAIN", re.compile("(?!)"))
    assert found == [read_page(p) for p in pages]


def test_a_tag_that_repeats_is_read_once(monkeypatch):
    read = []
    feed = listing_html._TagReader.feed
    monkeypatch.setattr(listing_html, "_TAGS", {})
    monkeypatch.setattr(listing_html._TagReader, "feed", lambda self, tag: (read.append(tag), feed(self, tag)))
    assert len(read_page(page(ROW.format(extra="") * 50))) == 50
    assert len(read) == len(set(read)) < 30


def test_rows_with_the_same_tags_are_walked_once(monkeypatch):
    walked, read = [], []
    open_tag, feed = listing_html._TableParser.open, listing_html._TagReader.feed
    monkeypatch.setattr(listing_html, "_TAGS", {})
    monkeypatch.setattr(listing_html, "_LAYOUTS", {})
    monkeypatch.setattr(listing_html._TableParser, "open", lambda self, *tag: (walked.append(tag), open_tag(self, *tag)))
    monkeypatch.setattr(listing_html._TagReader, "feed", lambda self, tag: (read.append(tag), feed(self, tag)))
    # Links differ from row to row.
    rows = "".join(ROW.format(extra=f'<td class="x="><a href="/trades/{i}">{i} &amp; more</a></td>') for i in range(200))
    found = read_page(page(rows))
    assert [row["cells"][9] for row in found] == [f"{i} & more" for i in range(200)]
    assert {row["politician"] for row in found} == {"Bo J. Reed"}
    assert len(walked) < 60 and len(read) < 30


def test_rows_that_are_not_whole_are_read_with_what_surrounds_them(monkeypatch):
    row = ROW.format(extra="")
    pages = [page(rows) for rows in (
        row + row.replace("</tr>", "") + row,
        row.replace("</tr>", "</TR>") + row * 2,
        row + row.replace(" Self ", "<table><tbody><tr><td>Self</td></tr></tbody></table>") + row,
        row + row.replace("</tr>", "</tbody></tr>") + row,
        "<tr>" + row + row,
        "<tr/>" + row + "<tr></tr>",
        row + "<tr><td>advert</td></tr><tr>" + row,
    )]
    pages.append(f"<div>{page(row.replace(' Self ', '</div>') + row)}</div>")
    found = [read_page(p) for p in pages]
    # Without layouts every row is read tag by tag.
    monkeypatch.setattr(listing_html, "whole_row", lambda source: None)
    assert found == [read_page(p) for p in pages]


def test_rows_that_differ_in_classes_of_no_field_are_found_by_one_pattern(monkeypatch):
    split, tags = [], listing_html.PLAIN_TAG

    class Watched:
        def split(self, source):
            split.append(source)
            return tags.split(source)

    monkeypatch.setattr(listing_html, "_ROW_PATTERNS", [])
    monkeypatch.setattr(listing_html, "PLAIN_TAG", Watched())
    rows = "".join(ROW.format(extra=f'<td class="size size-{i}">{i}</td>').replace("q-field party", f"q-field party-{i}")
                   for i in range(400))
    found = read_page(page(rows))
    assert [row["cells"][9] for row in found] == [str(i) for i in range(400)]
    assert {row["party"] for row in found} == {"Republican"}
    assert len(split) <= listing_html.ROWS_PER_PATTERN


# Changes to a row's markup, made up for the test: most move a field, add one or take one away.
CHANGES = [("<td>", '<td class="q-field">'), ("q-field party", "q-field"), ("q-field party", "party"), ("q-field party", "party q-field"),
           ("q-field party", "q-field  issuer-ticker "), ("q-field issuer-ticker", "q-field  issuer-ticker"),
           ("q-field issuer-ticker", "q-field issuer-tickers"), ("issuer-name", "issuer-name x"), ("politician-name ", ""),
           ('class="size"', 'class="&#113;-field"'), ('class="size"', 'class="q-field issuer-ticker"'), ('class="size"', 'class=""'),
           ('class="size"', 'class="a<b"'), ('class="size"', 'id="size"'), ('href="/a"', 'href="</tr>"'), ('href="/a"', 'href="a>b"'),
           ('href="/a"', 'href="q-field"'), ('href="/a"', "href='/a'"), (" Self ", " S < f "), (" Self ", "<b>Self</b>"), (" Self ", "&lt;")]


def test_a_pattern_takes_no_row_with_other_fields(monkeypatch):
    whole = ROW.format(extra="").replace("<td> Self", '<td class="size"> Self').replace("<a>", '<a href="/a">')
    rows = [whole] + [whole.replace(old, new, 1) for old, new in CHANGES]
    assert len(set(rows)) == len(rows)
    # Each row gives a pattern that all others are then held against.
    monkeypatch.setattr(listing_html, "ROWS_PER_PATTERN", 1)
    pairs = [page(a + b) for a in rows for b in rows]
    monkeypatch.setattr(listing_html, "MAX_ROW_PATTERNS", len(rows))
    found = [read_page(p) for p in pairs]
    monkeypatch.setattr(listing_html, "whole_row", lambda source: None)
    assert found == [read_page(p) for p in pairs]


def _strptime_published(text: str, as_of: dt.date):
    if "Today" in text:
        return as_of
    if "Yesterday" in text:
        return as_of - dt.timedelta(days=1)
    for layout in ("%Y %d %b", "%d %b%Y"):
        try:
            return dt.datetime.strptime(text, layout).date()
        except ValueError:
            pass
    return None


def brute_force_kept(pages_rows, days=7):
    """Walk each crawl page by page and row by row, stopping at the first old row."""
    crawls: dict = {}
    for r in pages_rows:
        crawls.setdefault(r["crawl_id"], []).append(r)
    kept = set()
    for crawl_id, pages in crawls.items():
        done = False
        for p in sorted(pages, key=lambda x: x["page"]):
            result = read_page(p["html"])
            if isinstance(result, str) or done:
                continue
            for i, row in enumerate(result):
                if row["error"] is not None:
                    continue
                pub = _strptime_published(row["cells"][2].strip(), p["as_of"])
                if pub is None:
                    continue
                if pub <= p["as_of"] - dt.timedelta(days=days):
                    done = True
                    break
                kept.add((crawl_id, p["page"], i))
    return kept


def test_ordered_stop_matches_a_sequential_walk(spark, sf01):
    from stocktrail.operators import ingest as G
    from stocktrail.sources.listing import extract_listing_rows
    from stocktrail.sources.tables import listing_pages

    pages = listing_pages(spark, sf01)
    extracted = extract_listing_rows(pages)
    kept = G.kept_rows(G.with_published(extracted)).select("crawl_id", "page", "row_idx")
    got = {tuple(r) for r in kept.collect()}
    want = brute_force_kept([r.asDict() for r in pages.collect()])
    assert got == want and len(got) > 0


# Made-up field values: any text, including markup characters, entities and white space.
field_text = st.text(
    alphabet=st.sampled_from(list("abcXYZ &<>\"'é;#\n\t -–.:0123456789")), min_size=1, max_size=12
)


def _render_row(f: dict) -> str:
    e = html.escape
    return (
        "<tr>"
        f'<td><h3 class="q-fieldset politician-name text-[13px]"><a>{e(f["politician"])}</a></h3>'
        f'<div><span class="q-field party">{e(f["party"])}</span>'
        f'<span class="q-field chamber">{e(f["chamber"])}</span>'
        f'<span class="q-field state">{e(f["state"])}</span></div></td>'
        f'<td><h3 class="q-fieldset issuer-name">{e(f["issuer_name"])}</h3><br>'
        f'<span class="q-field issuer-ticker">{e(f["issuer_ticker"])}</span></td>'
        + "".join(f"<td><span>{e(f[c])}</span></td>" for c in WHOLE)
        + '<td><a href="#">Details</a></td></tr>'
    )


WHOLE = ["published", "traded_date", "filed_after", "owner", "type", "size", "price"]
CLASS_FIELDS = ["politician", "party", "chamber", "state", "issuer_name", "issuer_ticker"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.fixed_dictionaries({k: field_text for k in CLASS_FIELDS + WHOLE}), max_size=5))
def test_render_then_read_returns_the_fields(records):
    page_html = "<html><body>" + TABLE.format(rows="\n".join(_render_row(r) for r in records)) + "</body></html>"
    result = read_page(page_html)
    assert len(result) == len(records)
    for row, want in zip(result, records):
        assert row["error"] is None
        for c in CLASS_FIELDS:
            assert row[c] == want[c]
        assert row["cells"][2:9] == [want[c] for c in WHOLE]


def test_pages_without_a_trades_table_give_one_error_each(spark, sf01):
    from pyspark.sql import functions as F

    from stocktrail.sources.listing import extract_listing_rows
    from stocktrail.sources.tables import read_table

    # The shared web-pages table has no trades table at all: every page is a page-level error.
    pages = read_table(spark, sf01, "pages").select(
        "page_id",
        F.lit(None).cast("long").alias("crawl_id"),
        F.lit(None).cast("date").alias("as_of"),
        F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        "html",
    )
    out = extract_listing_rows(pages)
    assert out.count() == pages.count()
    assert out.where(F.col("row_idx").isNotNull() | F.col("error").isNull()).count() == 0


def _regex_read(page_html: str):
    """A second reader, by regular expressions, for the layout of the stored listing pages."""
    p = re.sub(r"<!--.*?-->", "", page_html, flags=re.S)
    p = re.sub(r"<script\b.*?</script>", "", p, flags=re.S | re.I)
    m = re.search(r'<table class="q-table trades-table">(.*?)</table>', p, flags=re.S)
    if not m:
        return "no table"
    b = re.search(r"<tbody>(.*?)</tbody>", m.group(1), flags=re.S)
    if not b:
        return "no tbody"

    def text(s):
        return html.unescape(re.sub(r"<[^>]+>", "", s))

    out = []
    for tr in re.findall(r"<tr\b[^>]*>(.*?)</tr>", b.group(1), flags=re.S):
        tds = re.findall(r"<td\b[^>]*>(.*?)</td>", tr, flags=re.S)
        row = {"cells": [text(t) for t in tds]}
        if len(tds) >= 9:
            fields = [text(x) for x in re.findall(r'<span class="q-field(?: [^"]*)?">(.*?)</span>', tds[0], flags=re.S)]
            pol = re.search(r'<h3 class="q-fieldset politician-name text-\[13px\]">(.*?)</h3>', tds[0], flags=re.S)
            iss = re.search(r'<h3 class="q-fieldset issuer-name">(.*?)</h3>', tds[1], flags=re.S)
            tic = re.search(r'<span class="q-field issuer-ticker">(.*?)</span>', tds[1], flags=re.S)
            if len(fields) == 3 and pol and iss and tic:
                row.update(politician=text(pol.group(1)), party=fields[0], chamber=fields[1],
                           state=fields[2], issuer_name=text(iss.group(1)), issuer_ticker=text(tic.group(1)))
        out.append(row)
    return out


def test_reader_agrees_with_a_regex_reader_on_stored_pages(spark, sf01):
    from stocktrail.sources.tables import listing_pages

    keys = ("politician", "party", "chamber", "state", "issuer_name", "issuer_ticker")
    for r in listing_pages(spark, sf01).select("html").collect():
        a, b = read_page(r.html), _regex_read(r.html)
        assert isinstance(a, str) == isinstance(b, str)
        if isinstance(a, str):
            continue
        assert [x["cells"] for x in a] == [y["cells"] for y in b]
        assert [tuple(x.get(k) for k in keys) for x in a] == [tuple(y.get(k) for k in keys) for y in b]


def test_published_days_in_both_layouts_and_neither(spark):
    from pyspark.sql import functions as F

    from stocktrail.functions.dates import listing_date

    # Cell texts made up for the test.
    texts = ["2024 5 Jun", "2024 05 Jun", "5 Jun2024", "15 Jun2024", "12024 5 Jun", "5 Jun 2024", "2024 Jun 5", "2024 5 Juni", "31 Feb2024",
             "2024 31 Feb", "05 Jun2024", "5 5 Jun", "5  Jun2024", "2024  5 Jun", "5 jun2024", " 2024 5 Jun", "", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    tried = F.coalesce(F.try_to_date("t", "yyyy d MMM"), F.try_to_date("t", "d MMMyyyy"))
    found = rows.select("t", listing_date("t").alias("day"), tried.alias("want")).collect()
    assert [r.day for r in found] == [r.want for r in found]
    assert [r.day for r in found[:3]] == [dt.date(2024, 6, 5)] * 3
