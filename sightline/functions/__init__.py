"""Column expressions: text cleanup, weather JSON unpacking and the hexagonal cell grid."""
