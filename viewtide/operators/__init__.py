"""Skew-resistant DataFrame transforms shared by jobs and reports. None sends all rows of a hot key to one task."""
