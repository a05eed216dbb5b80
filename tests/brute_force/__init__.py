"""Single-machine Python reference implementations for results that SQL cannot express, favoring clarity over speed."""
