"""Inputs and outputs: declared schemas, table loading, snapshots and stores."""
