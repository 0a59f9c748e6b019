"""Serialize exchange messages as framed topic records and deserialize them into trades."""
