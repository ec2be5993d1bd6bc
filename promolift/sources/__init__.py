"""Input tables: declared schemas, checked reads, order loading and customer dimensions."""
