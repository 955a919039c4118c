"""Table maintenance: repair, retention and reconciliation."""
