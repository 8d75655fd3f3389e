"""DataFrame transformations from raw postal codes to address rows. None of them write to tables."""
