"""DataFrame-to-DataFrame operators.  They work on batch and streaming input alike
wherever the semantics allow, and never collect data rows to the driver."""
