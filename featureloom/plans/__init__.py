"""Multi-step workflows: preparing tables, running feature lists and reporting on runs."""
