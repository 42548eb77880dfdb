"""Technical indicators and trading rules, computed per symbol."""
