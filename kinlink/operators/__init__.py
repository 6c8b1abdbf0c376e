"""Table-in, table-out operators of the identity job."""
