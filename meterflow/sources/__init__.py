"""Readers with declared schemas, and writers that never delete earlier output."""
