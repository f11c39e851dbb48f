"""Writers: key/value text, replaced tables, versioned state and encoded text."""
