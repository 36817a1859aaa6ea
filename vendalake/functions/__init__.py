"""Column functions: Unicode normalisation, white space, name keys and e-mail checks."""
