"""Revenue series kept current from an order stream."""
