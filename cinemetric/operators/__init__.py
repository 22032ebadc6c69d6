"""DataFrame-to-DataFrame operators: models, reports and analyses."""
