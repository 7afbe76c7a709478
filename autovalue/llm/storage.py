"""Intermediate tables in the cluster's shared folder."""

from autovalue.workspace import new_folder, stored

__all__ = ["new_folder", "stored"]
