"""Test data builders and simple, unoptimized reference implementations to check the library against."""
