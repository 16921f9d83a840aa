"""DataFrame -> DataFrame transformations of statements of reasons."""
