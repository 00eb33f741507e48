"""Read inputs, write outputs and persist tables between runs."""
