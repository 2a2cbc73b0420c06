"""Readers and writers for input tables, SQL, exports, versioned outputs and HTML documents."""
