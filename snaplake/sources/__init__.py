"""The lake layout, snapshot listing, landed CSV parsing, readers and writers."""
