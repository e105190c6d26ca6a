"""Skew-resistant DataFrame operators that Spark lacks, designed so that a hot key never lands in a single task."""
