"""Named reports, marts and jobs over the shop's tables."""
