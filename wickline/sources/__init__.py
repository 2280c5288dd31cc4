"""Readers and writers for raw files, provider responses, the data lake, exports and the model store."""
