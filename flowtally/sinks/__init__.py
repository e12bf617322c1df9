"""Writers: pair text, document indexes and encoded text files."""
