"""Test data builders and slow but simple reference implementations."""
