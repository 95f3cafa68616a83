"""Writers: message encoding and the broker topic."""
