"""Pipeline jobs. Each reads its inputs, applies the operators, publishes its outputs and writes a run log."""
