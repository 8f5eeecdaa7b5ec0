"""How jobs use the cluster: sessions, staged results, skew-safe joins and overlapping actions."""
