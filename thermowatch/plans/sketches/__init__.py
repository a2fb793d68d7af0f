"""Fleet-wide estimates from fixed-size, mergeable sketches."""
