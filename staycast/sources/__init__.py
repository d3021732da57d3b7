"""Readers and writers: table schemas, the site directory layout and the stores shared between pipeline stages."""
