"""DataFrame transformations that are independent of storage paths and publish no output."""
