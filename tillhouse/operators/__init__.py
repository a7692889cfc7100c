"""DataFrame transformations and warehouse table maintenance."""
