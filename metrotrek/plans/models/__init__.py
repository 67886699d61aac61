"""Jobs that train models on the sheets, save them and evaluate them on holdout data."""
