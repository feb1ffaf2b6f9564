"""DataFrame-to-DataFrame transformations. They do not read tables or depend on storage paths."""
