"""Ready-made jobs. Each takes a session and the folder of the input tables, and returns its result as a DataFrame.

Input tables are never changed. A job that writes does so in a new warehouse in the cluster's shared folder;
to work on lasting tables, call what the job calls with a ``Warehouse`` of your own.
"""
