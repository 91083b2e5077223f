"""Text serialisation of model settings."""

import json
from dataclasses import asdict


class PrintableSettings:
    """Mixin that adds text serialisation to model settings dataclasses."""

    def as_json(self) -> str:
        """Serialise the settings as a JSON object for reports."""
        return json.dumps(asdict(self), sort_keys=True)

    def as_lines(self) -> str:
        """Serialise the settings as ``name: value`` lines, the format stored in the registry."""
        return "\n".join(
            f"{name}: {value}" for name, value in sorted(asdict(self).items())
        )
