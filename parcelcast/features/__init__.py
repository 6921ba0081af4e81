"""Features and training sets for the valuation-error models, built from generic pipeline stages."""
