"""DataFrame transformations and distributed training loops."""
