"""DataFrame transformations and model training functions, independent of table locations."""
