"""Templates for detecting standard licence notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """The text of a licence notice and the label assigned to its matches.

    `wording` may match approximately, but `must_keep`, the phrase that distinguishes this licence
    from similar ones, must match exactly. If it is omitted, all of `wording` must match exactly.
    """

    label: str
    wording: str
    must_keep: str | None = None


def _build_gnu_templates(label: str, name: str) -> list[Template]:
    notice = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    return [
        Template(label, notice, name),
        Template(label, f"licensed under the {name}", name),
    ]


# Phrases that assign a label wherever they appear in a document.
KEY_PHRASES = [
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
]

# The names and standard notices of widely used public licences.
NOTICES = [
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License"
    ),
    Template(
        "apache-2.0",
        'Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "source and binary forms",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    *_build_gnu_templates("agpl", "GNU Affero General Public License"),
    *_build_gnu_templates("gpl", "GNU General Public License"),
    *_build_gnu_templates("lgpl", "GNU Lesser General Public License"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
        "with or without fee",
    ),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "free of charge",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "free and unencumbered",
    ),
]
