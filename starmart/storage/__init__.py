"""Plain, scratch and versioned folders on the cluster's shared file system."""
