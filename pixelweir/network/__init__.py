"""Neural network computations that run within a single task on a small batch of images."""
