"""Dataset builders: related tables derived reproducibly from keyed hash draws."""
