"""Generic DataFrame operators that are independent of any catalogue's schema."""
