"""DataFrame-to-DataFrame building blocks of histories and dimensions."""
