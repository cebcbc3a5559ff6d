"""Generic DataFrame operators, independent of the retail reports."""
