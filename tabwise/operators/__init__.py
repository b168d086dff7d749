"""Generic DataFrame operators; none of them names a particular table."""
