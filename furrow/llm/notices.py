"""Public licence texts and notices to look for, each with phrases that must be there."""

from __future__ import annotations

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event
shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption)
however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising
in any way out of the use of this software, even if advised of the possibility of such damage."""

#: Whole licences.
LICENSES = {
    "bsd-2-clause": (_BSD + _BSD_DISCLAIMER, [
        "Redistributions in binary form must reproduce the above copyright notice",
        "other materials provided with the distribution. This software is provided", "arising in any way out of the use of this software"]),
    "bsd-3-clause": (_BSD + _BSD_NAMES + _BSD_DISCLAIMER, [
        "Redistributions in binary form must reproduce the above copyright notice", "used to endorse or promote products derived from this software",
        "arising in any way out of the use of this software"]),
    "isc-license": ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. The software is provided "as is" and the author
disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness. In no event shall the
author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance
of this software.""", ["with or without fee is hereby granted", "disclaims all warranties with regard to this software"]),
    "mit-license": ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject
to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties
of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software
or the use or other dealings in the software.""", [
        "free of charge, to any person obtaining a copy", "included in all copies or substantial portions of the Software",
        "without warranty of any kind, express or implied", "out of or in connection with the software"]),
    "unlicense": ("""This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial,
and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest
in the software to the public domain.""", ["free and unencumbered software released into the public domain", "dedicate any and all copyright interest"]),
    "zlib": ("""This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented
as being the original software. 3. This notice may not be removed or altered from any source distribution.""", [
        "The origin of this software must not be misrepresented", "Altered source versions must be plainly marked as such"]),
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

#: What files and pages say to name their licence.
STATEMENTS = {
    "agpl-notice": (_GNU.format("Affero", 3), ["GNU Affero General Public License", "Free Software Foundation"]),
    "apache-2.0": ("Licensed under the Apache License, Version 2.0", ["Apache License, Version 2.0"]),
    "apache-2.0-header": ("""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""", ["except in compliance with the License"]),
    "bsd": ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met""", ["Redistribution and use in source and binary forms"]),
    "cc-by": ("Licensed under CC BY 4.0", ["CC BY 4.0"]),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", ["CC BY-NC 4.0"]),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", ["CC BY-SA 4.0"]),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", [
        "waived all copyright and related or neighboring rights"]),
    "epl-2.0": ("""This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0""", [
        "Eclipse Public License 2.0"]),
    "gpl-2.0": ("This work is licensed under the GNU General Public License version 2", ["GNU General Public License version 2"]),
    "gpl-3.0": ("This work is licensed under the GNU General Public License version 3", ["GNU General Public License version 3"]),
    "gpl-notice": ("""This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation""", ["GNU General Public License", "Free Software Foundation"]),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", [
        "with or without fee is hereby granted"]),
    "lgpl-notice": (_GNU.format("Lesser", 3), ["GNU Lesser General Public License", "Free Software Foundation"]),
    "mit-notice": ("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction""", ["free of charge, to any person obtaining a copy"]),
    "mit-statement": ("Released under the MIT License", ["the MIT License"]),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["Mozilla Public License, v. 2.0"]),
}
