"""Jobs composed from operators: the batch refresh, report suite and named queries."""
