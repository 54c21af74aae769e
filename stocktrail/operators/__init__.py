"""DataFrame-to-DataFrame operators: cleaning, reports, data-quality checks, sketches, graphs."""
