"""DataFrame transformations composed by batch and streaming jobs. They do not read or write tables."""
