"""Column functions: text normalisation and keyed hash draws."""
