"""Jobs: histories kept run by run, one-pass backfills, dimensions, and the
named workloads built from them."""
