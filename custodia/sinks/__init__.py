"""Table writers: plain writes, versioned all-or-nothing publishing and keyed upserts."""
