"""DataFrame-to-DataFrame steps of the warehouse; no I/O happens here."""
