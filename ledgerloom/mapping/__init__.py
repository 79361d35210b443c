"""Map the nine billing fields to column positions in sheets with varying layouts."""
