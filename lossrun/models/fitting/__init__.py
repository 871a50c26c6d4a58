"""Shared components for iterative training: cached row blocks, losses and a Newton solver."""
