"""Jobs that fit, tune and apply classifiers."""
