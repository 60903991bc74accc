"""Jobs that write to a store. Each can be retried after a failure without creating duplicate rows."""
