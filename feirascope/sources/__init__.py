"""Storage layer: table schemas, readers, output writers and scratch space."""
