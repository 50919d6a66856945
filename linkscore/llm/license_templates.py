"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and its identifying text. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# The names of the three most common software licenses.
COMMON_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Additional license names, identifiers and short rights statements.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License", exact=True),
    Template("apache", "SPDX-License-Identifier: Apache", exact=True),
    Template("bsd", "SPDX-License-Identifier: BSD", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by", "Creative Commons Attribution 4.0", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("gpl", "SPDX-License-Identifier: GPL", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mit", "SPDX-License-Identifier: MIT", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

# The opening sentences of each license's standard file header.
NOTICES = (
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable"
        " law or agreed to in writing, software distributed under the License is distributed on an"
        ' "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
