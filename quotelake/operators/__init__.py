"""Reusable, skew-resistant DataFrame operators that avoid concentrating a hot key's rows in a single task."""
