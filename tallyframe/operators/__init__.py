"""DataFrame transformations that build, merge, read and encode profiles."""
