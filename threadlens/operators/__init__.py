"""Generic DataFrame operators that handle data skew from hot keys."""
