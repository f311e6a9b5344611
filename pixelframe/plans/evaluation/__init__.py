"""Jobs that evaluate and compare the scenarios in a prediction log."""
